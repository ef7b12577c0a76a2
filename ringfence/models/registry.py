"""Resolve model names in settings to built-in stubs or custom models given as ``package.module:attribute``.

Custom models are imported by name, so settings must be as trusted as code.
"""

from __future__ import annotations

import pkgutil

from ringfence.models.chat import ChatModel, ContextEcho
from ringfence.models.embedders import Embedder, HashedWords
from ringfence.models.offline import offline_chat_model, offline_embedder
from ringfence.settings import Settings


def create_embedder(settings: Settings) -> Embedder | None:
    """Return a ``hashed-words/<dimension>``, ``hosted-stand-in/<dimension>`` or custom embedder, or None if unset."""
    if settings.embedder is None:
        return None
    family, _, dimension = settings.embedder.partition("/")
    factory = {"hashed-words": HashedWords, "hosted-stand-in": offline_embedder}.get(
        family
    )
    return (
        factory(int(dimension))
        if factory
        else _import_model(settings.embedder, Embedder)
    )


def create_chat_model(settings: Settings) -> ChatModel:
    """Return a context echo (``first-words`` or ``last-words``), ``hosted-stand-in`` or custom chat model."""
    if settings.chat_model in ("first-words", "last-words"):
        return ContextEcho(
            settings.system_template, from_end=settings.chat_model == "last-words"
        )
    if settings.chat_model == "hosted-stand-in":
        return offline_chat_model(settings.system_template)
    return _import_model(settings.chat_model, ChatModel)


def _import_model[Model](name: str, expected_type: type[Model]) -> Model:
    model = pkgutil.resolve_name(name) if ":" in name else None
    if not isinstance(model, expected_type):
        raise ValueError(f"{name!r} names no {expected_type.__name__}")
    return model
