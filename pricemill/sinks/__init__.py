"""Writers: headerless text reports, sharded outputs and staged tables."""
