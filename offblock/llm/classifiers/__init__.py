"""Text classifiers trained on a bounded sample of labelled documents."""
