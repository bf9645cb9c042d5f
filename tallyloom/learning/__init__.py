"""Models trained on order data: refund risk, shipping delay, revenue forecasts and merchant segments."""
