"""Tables maintained incrementally with Structured Streaming.

Events arrive up to six months late, and a few are dated decades ahead. No watermark is used, because
future-dated events would advance it and cause late events to be dropped. State is kept per customer,
account or period. Where per-event state would be needed, the stored table is used instead.
"""
