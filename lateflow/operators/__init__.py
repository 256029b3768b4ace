"""Pure DataFrame operators: staging, fact, KPIs, features, splits, models, explanations, cases."""
