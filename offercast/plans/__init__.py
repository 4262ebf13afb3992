"""Lending business logic, implemented as DataFrame transformations."""
