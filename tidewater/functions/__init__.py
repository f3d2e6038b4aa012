"""Column expressions shared by the models: text cleaning, keys, rule bands."""
