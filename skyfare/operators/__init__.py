"""DataFrame -> DataFrame operators of the fare job."""
