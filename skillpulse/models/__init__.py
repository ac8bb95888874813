"""Predictive models. Each is saved to the warehouse and evaluated against a naive baseline."""
