"""Column expressions and the small value types that go with them. Nothing here runs a job."""
