"""Column expressions shared by the jobs: text stripping, listing grammar,
UTF-8 checks and small numeric helpers. All are built-in Spark expressions,
so they run inside whole-stage code generation."""
