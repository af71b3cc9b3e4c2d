"""cartsentry: Spark feature jobs for shopper-fraud models of a grocery-delivery marketplace.

The library turns operational tables (deliveries, fraud labels, batches, picking sets, item
lines, anomaly signals, card swipes, shopper attributes and wages) into labelled per-delivery
feature tables and trailing per-shopper history, plus the checks and reports a data team needs
to trust them. Everything is expressed as lazy DataFrame plans so that Catalyst and adaptive
execution choose the physical strategy.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
