"""fleetspark: machine-condition analytics for many tenants at once, on Spark.

Raw sensor arrivals are cleaned into canonical long readings, scored against
each machine's trailing baseline, normal ranges and physical failure rules,
rolled up hourly and ranked by risk; maintenance documents are parsed, chunked
and searched lexically and densely.  Every operator is a lazy DataFrame
function keyed by ``tenant_id``.
"""

__all__ = ["session"]
