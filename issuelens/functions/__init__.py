"""Column expressions: built-in Spark functions only, so they run inside
whole-stage code generation on the executors, in batch and streaming plans."""
