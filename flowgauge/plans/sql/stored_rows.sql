-- The stored features, with their columns spelled as the jobs return them.
SELECT * FROM stored_features AS stored (
    filename, keyIp, tstamp, fPackets, fBytes, bPackets, bBytes, minFpktLen, maxFpktLen,
    meanLenFsm, stdLenFqsm, minBpktLen, maxBpktLn, meanLenBsm, stdLenBqsm, Ftotalduration,
    Favgduration, FcountdurationMore1, FcountdurationLess1, Btotalduration, Bavgduration,
    BcountdurationMore1, BcountdurationLess1, fLess100, bLess100, fLess500, bLess500, fLess1000,
    bLess1000, fBig1000, bBig1000, FavePktPerSecond, BavePktPerSecond, InnerOneToMulty,
    OutOneToMulty)
