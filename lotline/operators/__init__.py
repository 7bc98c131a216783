"""DataFrame -> DataFrame operators of the build and of the serving reports."""
