"""Composable DataFrame -> DataFrame operators of the retract-and-reorder study."""
