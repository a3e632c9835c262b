"""Handwritten digits: image preprocessing, similarity search and neural network classifiers."""
