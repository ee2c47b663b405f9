"""agora: social-network analytics on Spark.

Ranks users by influence, scores posts per user by label propagation over a
user/tag/post graph, suggests friends, builds feeds, comment threads and chat
inboxes for a whole population at once, applies request logs to table
snapshots, ingests post and chat streams, and runs nearest-neighbour retrieval
over embeddings. Everything is expressed with DataFrames so that Catalyst plans
it and the work is partitioned across the cluster.
"""

__all__ = ["session"]
