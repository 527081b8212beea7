"""DataFrame -> DataFrame operators: transfers, wallet profiles, features, models and their evaluation."""
