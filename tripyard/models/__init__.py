"""Linear regression over numeric and categorical columns, and the tip model built on it."""
