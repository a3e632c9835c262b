"""Feature preparation, models, metrics and tuning.

Training uses MLlib wherever it provides the model. Custom implementations cover models that MLlib lacks, and cases
where a whole hyperparameter grid can share each pass over the data. Only model parameters are collected to the driver.
"""
