"""Demand, inventory, logistics and vendor reports, implemented as DataFrame transformations."""
