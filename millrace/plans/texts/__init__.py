"""Text and web page processing: sentence splitting, word co-occurrence, TF-IDF, lemmatisation and URL parsing."""
