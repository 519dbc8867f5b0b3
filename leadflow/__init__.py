"""Spark-native analytics for the lifecycle of cold-outreach sales leads.

The package turns the data work of an outreach pipeline into DataFrame
transformations: which contacts may be enrolled once suppression lists and
cooldowns apply, how enrolled leads are classified and drained, how address
verification is tracked, how tracked state is reconciled with a sequencer's
exports, and the operational reports around all of it.

Every operator takes DataFrames and returns DataFrames; the clock is always
an explicit ``now`` argument and nothing is collected to the driver.
"""

from leadflow.config import AS_OF, Policy

__all__ = ["AS_OF", "Policy"]
