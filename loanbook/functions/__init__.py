"""Column expressions: business classifications, date rules and orderings."""
