"""Jobs for ophthalmology practice data: patients, medical histories and exam measurements."""
