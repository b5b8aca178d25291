"""orderwatch: find wrong-patient retract-and-reorder events in clinical order histories.

A retract-and-reorder (RAR) event is an order placed for one patient, cancelled within minutes
and placed again for another patient by the same user. The package detects such events with
Spark DataFrame operators, enriches them with user, encounter, department and calendar context,
merges each user's review windows into intervals and pulls the matching audit-log rows.
"""

from orderwatch.config import StudyConfig

__all__ = ["StudyConfig"]
