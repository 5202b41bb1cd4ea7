"""Machine learning models, trained on shop history before a cutoff and evaluated on later data.

Entry points take a SparkSession and ``data_dir``. Those that persist a model also take a ``root``
and save the model under its ``models`` directory.
"""
