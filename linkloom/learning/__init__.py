"""Models trained on the corpus and metrics for evaluating corpus quality."""
