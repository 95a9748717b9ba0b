"""The nightly batch: cleaned transactions and the average loan per district."""
