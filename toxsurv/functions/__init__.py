"""Column expressions: built-in Spark functions only, so everything stays inside whole-stage codegen."""
