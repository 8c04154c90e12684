"""Models trained on stock bars using MLlib or plain aggregations."""
