"""Scalar expression builders.

These take and return Spark SQL strings, so a whole expression reaches the JVM in one Py4J call, where the equivalent
``Column`` tree would take hundreds. None of them depends on the session time zone or ANSI mode.
"""
