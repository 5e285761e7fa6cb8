"""Storage-agnostic DataFrame operators for validation, joins, model fitting and reporting."""
