"""Jobs: compositions of operators over one folder of input tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame; the
``run_*`` functions execute a whole job and write its outputs.
"""
