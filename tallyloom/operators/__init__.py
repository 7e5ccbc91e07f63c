"""Reusable DataFrame transformations that tolerate data skew from a single hot key."""
