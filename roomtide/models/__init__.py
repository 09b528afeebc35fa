"""Rule-based forecasts, trained models and the experiments that compare them."""
