"""cartflow: the nightly load and analytics of an online shop, as Spark jobs.

Reads orders, products, customers, exchange rates, returns and web events;
normalises and validates them, setting each bad line aside with its reason;
builds a sales star schema and per-customer features; and answers revenue,
return and web-session questions.  Everything is expressed with DataFrames
and Spark SQL so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
