"""KPI definitions and a query API that computes them at any grain."""
