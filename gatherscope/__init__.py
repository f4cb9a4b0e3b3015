"""gatherscope: community-events analytics on Spark.

Raw exports of groups, events (with nested RSVPs), users (with nested
memberships) and venues are staged, checked and turned into marts for event
performance, point-in-time membership, member and group engagement, audience
overlap, topic reach and membership growth.  Everything is a lazy DataFrame
transformation; only bounded summaries (counts, split points, convergence
checks) ever reach the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "queries"]
