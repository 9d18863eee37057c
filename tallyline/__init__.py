"""Spark jobs for video, e-commerce and flight-booking data.

``plans`` and ``streaming`` contain the runnable jobs, ``operators`` and ``models`` the underlying
DataFrame transformations, ``sources`` the readers and writers, and ``functions`` the shared column
expressions.
"""

__version__ = "0.1.0"
