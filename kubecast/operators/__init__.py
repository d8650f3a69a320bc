"""DataFrame -> DataFrame operators over series records, samples and stored data sets."""
