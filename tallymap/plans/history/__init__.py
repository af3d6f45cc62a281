"""Run and delivery history: stored results, drift between runs, data arrival and run audits."""
