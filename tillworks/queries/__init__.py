"""Built-in queries that run the library against a directory of extracts.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables
use a new warehouse under the shared directory and never modify `data_dir`.
"""
