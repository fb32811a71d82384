"""Whole jobs and reports over a folder of landing tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; nothing is collected to the driver.
"""
