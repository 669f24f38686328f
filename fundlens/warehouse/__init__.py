"""Star schema with two dimension tables, four fact tables, load rules and standard reports."""
