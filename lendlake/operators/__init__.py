"""DataFrame transformations that implement the business logic, independent of table storage."""
