"""Models trained on the records: ratings, predictions, recommendations and segments."""
