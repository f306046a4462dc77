"""League business logic, implemented as DataFrame transformations."""
