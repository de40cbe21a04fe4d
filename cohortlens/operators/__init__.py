"""DataFrame operators: cohorts, features, phenotypes, sequences, splits, models, evaluation."""
