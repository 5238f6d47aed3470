"""Interrupt detection for sensor-station networks on Spark.

Stations report 14 sensor channels every few minutes. The library reads their
text files and message topics, finds where a channel went silent or came back,
keeps the reports leading up to each silence as context blocks, and maintains
a catalog of stations and the load status of their feeds. Batch jobs are
DataFrame plans; the monitor is a Structured Streaming query whose results
equal the batch ones.
"""

__version__ = "0.1.0"
