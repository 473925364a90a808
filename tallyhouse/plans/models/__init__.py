"""Models trained on the current order lines: revenue forecasting, cost imputation and customer segmentation."""
