"""DataFrame transformations that are independent of table locations and triggers.

Most are lazy. Those that reuse an expensive result persist it first with ``materialize``.
"""
