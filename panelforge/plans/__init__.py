"""Complete jobs. Each public function takes ``(spark, folder)`` - a folder of market tables -
plus optional parameters, and returns a DataFrame. SQL files beside the modules state the same
results in plain SQL over the same tables and serve as test oracles."""
