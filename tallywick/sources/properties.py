"""Read Hadoop-style XML config files, where each ``<property>`` element has a ``<name>`` and a ``<value>``."""

from collections.abc import Callable, Mapping
from typing import Any
from xml.etree import ElementTree

from pyspark.sql import SparkSession

from tallywick.sources.filesystem import Location

# Maps a property name to the keyword argument it sets and the converter for its value.
type PropertyNames = Mapping[str, tuple[str, Callable[[str], Any]]]


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """Read a config file into a dict of property names to values, skipping properties without a value."""
    try:
        root = ElementTree.fromstring(Location(spark, path).read_bytes())
    except ElementTree.ParseError as error:
        raise ValueError(f"{path} is not well-formed XML: {error}") from None
    pairs = (
        (element.findtext("name", "").strip(), element.findtext("value"))
        for element in root.iter("property")
    )
    return {name: value for name, value in pairs if name and value}


def properties_to_kwargs(
    properties: Mapping[str, str], property_specs: PropertyNames
) -> dict[str, Any]:
    """Convert the properties in ``property_specs`` to typed keyword arguments.

    Unknown properties are ignored because they belong to other tools.
    """
    kwargs = {}
    for name, (keyword, convert) in property_specs.items():
        if name in properties:
            try:
                kwargs[keyword] = convert(properties[name])
            except ValueError:
                raise ValueError(f"{name} cannot be {properties[name]!r}") from None
    return kwargs
