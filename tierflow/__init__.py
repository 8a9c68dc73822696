"""tierflow: bronze, silver and gold layers, audits and streams for raw deliveries, as Spark jobs."""

__version__ = "0.1.0"
