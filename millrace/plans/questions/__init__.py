"""Text classification of programming questions by language."""
