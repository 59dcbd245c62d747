"""Column expressions: text folding, dates, numbers and projections."""
