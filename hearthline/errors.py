"""Exceptions raised for input that would produce incorrect results."""


class InputError(ValueError):
    """Base class for invalid input errors."""


class SchemaError(InputError):
    """A declared column is missing from a file or has an incompatible type."""


class LinkError(InputError):
    """The person files cannot be joined one-to-one."""


class RoleError(InputError):
    """A person could not be assigned a filing role."""


class ResultFileError(InputError):
    """A calculator result file does not match the export it is validated against."""


class DisclosureError(InputError):
    """A table cannot be published because a suppressed count can be derived from the visible cells."""


class ConvergenceError(InputError):
    """An iterative fit did not converge within the maximum number of iterations."""


class SummaryTooLargeError(InputError):
    """A summary has more rows than can safely be collected to the driver."""
