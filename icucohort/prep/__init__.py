"""Feature preparation: schema operators, encoding, splits, folds, scaling, sampling."""
