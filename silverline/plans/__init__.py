"""Stage plans: bronze, silver and gold built from the operators."""
