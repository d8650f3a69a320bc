"""kubecast: container-metric preparation, exploration and forecasting on Spark.

Every public function either transforms a DataFrame into a DataFrame (``operators``,
``functions``, ``models``) or reads tables from a folder and returns the result of a whole
job (``plans``, ``streaming``).  Nothing is collected to the driver except bounded metadata
such as a null profile, a coverage row or a single chosen timestamp.
"""

__version__ = "0.1.0"
