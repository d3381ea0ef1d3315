"""Port reference data: editions, closed ports, and port-to-site matching.

The port list is a lookup table with hundreds of rows that does not grow with traffic. Arrivals are
always aggregated per port before being joined to it.
"""
