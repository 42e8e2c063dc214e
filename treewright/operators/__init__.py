"""DataFrame transformations for cleaning, sampling, encoding, scoring, model explanation and evaluation."""
