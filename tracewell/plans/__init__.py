"""End-to-end jobs over the stored tables.

Every public function here takes ``(spark, root)``, where root is the folder
holding the input tables, plus optional keyword parameters, and returns a
DataFrame. Jobs that publish tables also write them (replacing earlier output)
and return what they wrote.
"""
