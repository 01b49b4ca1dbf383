"""Model evaluation on prediction tables: ROC, PR, AUC, confusion, reports, folds."""
