"""Migrate the findings table from the legacy schema to the current one."""

import logging

from threatloom.operators import findings
from threatloom.sources.store import Store

log = logging.getLogger(__name__)


def migrate_findings(store: Store) -> bool:
    """Migrate the store's findings table if needed, and return whether it was migrated.

    The old table remains active until the new one is fully written. A missing store is a no-op.
    """
    if not store.findings.exists():
        log.info("There are no findings at %s; nothing to migrate", store.location)
        return False
    findings_df = store.findings.read()
    if not findings.needs_migration(findings_df):
        log.info("The findings are in the current schema already")
        return False
    store.findings.replace(findings.migrate(findings_df))
    log.info("Migrated the findings at %s", store.location)
    return True
