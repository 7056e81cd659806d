"""Machine learning models: the topic classifier, a challenger model, and two clustering models."""
